SELECT example_id, score
FROM dense_examples LEFT JOIN set_scores ON kind = 'dense' AND id = example_id
