"""K-modes clustering of categorical data (Huang 1998).

``model`` holds the modes and assigns rows to clusters, ``seeding`` selects the initial modes,
``fitting`` refines them iteratively, ``estimator`` wraps the algorithm as a Spark ML estimator, and
``validation`` compares fitted models.
"""
