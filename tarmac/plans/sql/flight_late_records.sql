SELECT file, line_no, _id, flight_date, received_at FROM labelled
WHERE flight_date IS NOT NULL
  AND (CASE WHEN flight_date < DATE '2017-03-01' THEN 'jan_feb' ELSE 'mar_apr' END) IS DISTINCT FROM period
