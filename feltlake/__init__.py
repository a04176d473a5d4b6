"""feltlake: a Spark data lake, warehouse and analysis library for poker hand histories.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write also take an
``output_dir``; see :meth:`Warehouse.branch` for details. If a job has a ``.sql`` file of the same
name next to it, that file is the equivalent DuckDB query, and the tests compare the two results.
"""

from feltlake.session import build_session
from feltlake.sources.lake import register_views
from feltlake.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "register_views"]
