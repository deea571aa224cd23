-- Row counts per borough for the categories Burglary, Drugs, Fraud or Forgery and Robbery.
SELECT borough AS borough_major_category,
  count(*) FILTER (WHERE major_category = 'Burglary')::BIGINT AS "Burglary",
  count(*) FILTER (WHERE major_category = 'Drugs')::BIGINT AS "Drugs",
  count(*) FILTER (WHERE major_category = 'Fraud or Forgery')::BIGINT AS "Fraud or Forgery",
  count(*) FILTER (WHERE major_category = 'Robbery')::BIGINT AS "Robbery"
FROM area_crime GROUP BY 1
