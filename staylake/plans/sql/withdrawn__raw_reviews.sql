SELECT * FROM raw_reviews WHERE NOT contains(_source_file, 'dt=2025-06-19')
