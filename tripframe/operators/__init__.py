"""DataFrame-to-DataFrame operators: cleaning rules and funnels, exploration aggregates, exact and
approximate quantiles with global numbering, seeded samples and splits, linear solvers on
sufficient statistics, persistable pipeline stages, MLlib fare pipelines, evaluation and request
validation."""
