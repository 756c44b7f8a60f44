"""Customer recency, frequency and spend (RFM) analytics on Apache Spark."""
