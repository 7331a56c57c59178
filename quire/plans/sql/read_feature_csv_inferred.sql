-- Result of the read_feature_csv_inferred job over the input tables (DuckDB dialect).
SELECT * FROM labelled_features
