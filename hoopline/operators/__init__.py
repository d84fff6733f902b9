"""DataFrame transformations that process all games at once.

No operator assumes that a group fits in a single task. Order-dependent operations and joins of
rows to their group use ``skew.Slices`` to handle skew; everything else aggregates before shuffling.
"""
