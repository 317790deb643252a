"""Models fitted to crawl data: prediction, forecasting, clustering, embeddings and anomaly detection."""
