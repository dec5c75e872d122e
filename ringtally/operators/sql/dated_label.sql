SELECT report_id,
       concat_ws(' - ', if(kind = 'insurance', 'Call Report(INS)', 'Call Report'), client,
                 strftime(report_date, '%d-%m-%Y')) AS title
FROM known_runs
