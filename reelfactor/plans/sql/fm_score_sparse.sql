SELECT example_id,
       CASE WHEN example_id NOT IN (SELECT id FROM feature_sets WHERE kind = 'pending')
                THEN 'bad_features'
            WHEN score IS NULL THEN 'unknown_feature'
            ELSE 'ok' END AS status,
       score
FROM pending_examples
LEFT JOIN (FROM scored_pending WHERE model_name = 'rating') USING (example_id)
