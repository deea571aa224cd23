-- Attribute rows per height band and the share with heading accuracy above 60.
WITH a AS (SELECT * FROM player_attributes WHERE COLUMNS(*) IS NOT NULL),
p AS (
  SELECT * FROM players WHERE player_api_id IS NOT NULL AND player_name IS NOT NULL
    AND birthday IS NOT NULL AND height IS NOT NULL AND weight IS NOT NULL
), j AS (
  SELECT CASE WHEN p.height <= 175 THEN 'short' WHEN p.height <= 183 THEN 'medium_low'
              WHEN p.height <= 195 THEN 'medium_high' ELSE 'tall' END AS band,
         a.heading_accuracy
  FROM a JOIN p USING (player_api_id)
), b AS (SELECT * FROM (VALUES ('short'), ('medium_low'), ('medium_high'), ('tall')) t(band))
SELECT b.band, count(j.band)::BIGINT AS rows,
       count(*) FILTER (WHERE j.heading_accuracy > 60)::BIGINT AS above,
       CASE WHEN count(j.band) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE j.heading_accuracy > 60) / count(j.band) END AS percent
FROM b LEFT JOIN j USING (band) GROUP BY b.band
