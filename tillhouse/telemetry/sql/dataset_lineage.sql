WITH RECURSIVE links AS (
    SELECT DISTINCT unnest(j ->> '$.flow_definition.input_datasets[*]') AS a,
           j ->> '$.flow_definition.output_dataset' AS b
    FROM (SELECT try_cast(details AS JSON) AS j FROM flow_events WHERE event_type = 'flow_definition')
), walks (a, b, hops) AS (
    SELECT a, b, 1 FROM links
    UNION
    SELECT w.a, l.b, hops + 1 FROM walks w JOIN links l ON w.b = l.a WHERE hops < (SELECT count(DISTINCT a) FROM links)
)
SELECT a AS upstream_dataset, b AS downstream_dataset, min(hops)::INT AS hops FROM walks WHERE a <> b GROUP BY 1, 2
