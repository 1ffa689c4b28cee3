"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Operators that work across rows take grouping ``keys``. The default, ``("ledger_id",)``, computes
per-ledger results in a single job; ``keys=()`` treats the whole input as one ledger.
"""
