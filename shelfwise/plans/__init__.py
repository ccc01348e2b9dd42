"""The analyses, one module per business area.

Each module has DataFrame-in, DataFrame-out operators and, for each report,
a job function `name(spark, root, **params)` that reads the extract under
`root`, composes the operators into one lazy plan and returns the result.
"""
