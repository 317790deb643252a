"""Network analytics for crawls of file-sharing swarms, on Apache Spark."""

from swarmlens.sources.crawl import Crawl
from swarmlens.sources.periods import Dates, Months

__all__ = ["Crawl", "Dates", "Months"]
