SELECT client, report_date, position, brand AS "Brand", agent AS "CRE Name",
       first_call_time AS "First Call Time", last_call_time AS "Last Call Time", total_calls AS "Total Calls",
       initiated_calls AS "Initiated Calls", unique_contacts AS "Unique Contact", contacts AS "Contacts",
       contact_pct AS "Contact%"
FROM scorecard
