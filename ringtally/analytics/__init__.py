"""Analytics that supplement the daily reports: trends, leads, attendance and data quality."""
