"""Negative-binomial count models fitted, scored and compared as Spark jobs.

Observations never leave the executors: per-site fits run inside
``groupBy(...).applyInPandas`` on weighted distinct rows (a site's rows are
first reduced to distinct covariate patterns, so repeated rows cost nothing),
and the all-sites fit sums gradients and Hessians per partition.
"""
