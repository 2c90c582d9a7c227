-- State and team type values outside the model's lists.
SELECT 'locations' AS table_name, 'enum:state' AS rule, CAST(postal_code AS VARCHAR) AS row_key, state AS detail FROM locations WHERE state IS NOT NULL AND lower(state) NOT IN ('berlin', 'hamburg', 'brandenburg')
UNION ALL
SELECT 'teams' AS table_name, 'enum:team_type' AS rule, CAST(team_id AS VARCHAR) AS row_key, team_type AS detail FROM teams WHERE team_type IS NOT NULL AND lower(team_type) NOT IN ('sales', 'hr', 'it', 'logistics')
