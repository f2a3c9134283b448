"""Graph algorithms implemented as joins and aggregations over an edge table with ``source`` and ``target`` columns.

Each algorithm iterates to convergence and checkpoints periodically, so losing an executor only requires
recomputing a few iterations.
"""
