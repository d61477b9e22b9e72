"""Nine-class atlases of death rates and unemployment, built with Spark DataFrames."""

from ninefold.study import Study

__all__ = ["Study"]
