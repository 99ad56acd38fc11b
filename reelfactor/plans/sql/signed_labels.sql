SELECT example_id, if(label = 0, -1, 1) AS label, val IS NOT NULL AS is_valid, val AS features
FROM dense_examples LEFT JOIN feature_sets ON kind = 'dense' AND id = example_id
WHERE isfinite(label)
