-- Total convictions per major category.
SELECT major_category, coalesce(sum(value), 0)::BIGINT AS convictions FROM area_crime GROUP BY 1
