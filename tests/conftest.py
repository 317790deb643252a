"""Makes the shared fixtures available to all tests."""

from tests.fixtures import configure, empty_folder, odd_folder, small_crawl, spark

__all__ = ["configure", "empty_folder", "odd_folder", "small_crawl", "spark"]
