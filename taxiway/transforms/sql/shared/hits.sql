-- uses: incidents
-- Each incident once per distinct resource that it lists.
SELECT *, unnest(resource_ids) AS recurso_id FROM incidents
