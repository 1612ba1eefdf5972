"""churnwatch: keep a subscriber-churn classifier current with Spark.

Batch and streaming jobs that validate and accumulate monthly export batches,
measure drift with the Population Stability Index, prepare features, train,
store, score and evaluate a logistic-regression model, and retrain when drift
calls for it. See ``churnwatch.plans`` for the jobs and ``churnwatch.streaming``
for the streaming variants.
"""
