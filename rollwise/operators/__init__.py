"""Generic DataFrame operators: encoders, aggregates, ordered scans, profiles,
folds, metrics and learners. They know nothing about loans or applicants."""
