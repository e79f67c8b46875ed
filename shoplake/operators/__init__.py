"""DataFrame -> DataFrame operators: cleaning, joins, marts, serving shapes,
churn features and scoring, and event decoding and monitoring."""
