"""tekflow: exposure-key collection and publication as Spark DataFrame jobs.

The package turns batches and streams of key uploads into a deduplicated key
store, serves download requests against that store, and publishes signed
export archives.  Every operator takes and returns DataFrames; the heavy work
runs on executors and nothing key-sized is collected to the driver.
"""

from tekflow.config import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
