"""Jobs: the batch flow (sources -> bronze -> silver -> gold), publishing,
the lake inventory, churn scoring and the runnable queries built on them."""
