"""covermart: insurance data-mart reporting on Spark.

Every report is a plain function from a :class:`~covermart.sources.mart.Mart`
(a set of lazily read DataFrames) and explicit parameters to a DataFrame.
Nothing is collected to the driver; Spark plans, partitions and runs the work.
"""

from covermart.sources.mart import Mart

__all__ = ["Mart"]
