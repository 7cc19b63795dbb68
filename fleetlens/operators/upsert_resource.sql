-- Resource attributes of every landed point with service name and namespace upserted;
-- other keys keep their JSON values, and keys come out in sorted order.
WITH merged AS (
  SELECT record_id,
         CASE WHEN CASE WHEN json_valid(resource.attributes) THEN json_type(resource.attributes) = 'OBJECT' END
              THEN json_merge_patch(resource.attributes,
                                    '{"service.name":"gpu-fleet","service.namespace":"gpu.telemetry"}')
              ELSE json('{"service.name":"gpu-fleet","service.namespace":"gpu.telemetry"}') END AS j
  FROM otel_metrics
)
SELECT record_id,
       '{' || array_to_string(list_transform(list_sort(json_keys(j)),
                                             lambda k: to_json(k) || ':' || json_extract(j, '$."' || k || '"')),
                              ',') || '}' AS resource_attributes
FROM merged
