"""Batch analyses composed from the operators.

Unless documented otherwise, ``hits`` has non-null ``client``, ``ts`` and ``uri`` columns,
``sessions`` is the output of ``sessionize``, and ``lines`` has a ``raw_line`` column.
"""
