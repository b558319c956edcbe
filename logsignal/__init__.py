"""logsignal: service request log analytics and anomaly detection on Spark.

The package turns API-gateway request logs into per-interval counters and
per-service statistics, and finds unusual services in those statistics with
rules, density models, clustering and regression. Every operator is a function
from DataFrame to DataFrame (or a model whose ``transform`` adds columns), so
the heavy work stays on the executors and only model parameters reach the
Spark driver.
"""

__version__ = "0.1.0"
