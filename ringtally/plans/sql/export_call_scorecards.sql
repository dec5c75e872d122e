SELECT DISTINCT client, report_date, 0 AS record_no,
       ['Brand', 'CRE Name', 'First Call Time', 'Last Call Time', 'Total Calls', 'Initiated Calls',
        'Unique Contact', 'Contacts', 'Contact%'] AS fields
FROM scorecard
UNION ALL
SELECT client, report_date, position,
       [coalesce(field, '') FOR field IN [brand, agent, first_call_time, last_call_time, total_calls::TEXT,
                                          initiated_calls::TEXT, unique_contacts::TEXT, contacts::TEXT, contact_pct]]
FROM scorecard
