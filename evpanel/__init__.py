"""evpanel: daily time-series panels of binary event contracts on Spark.

The package turns landed exchange pages (market listings, daily candles and
trades) into per-contract daily panels, derives lagged return, volatility and
liquidity features with window functions, tunes and walk-forward-tests
boosted-tree return models, and reports signals, weights and PnL, for many
contract series in one job.

Layout:

* ``sources``   -- reading landed page tables and the paged exchange fetch.
* ``functions`` -- column expressions and window specs shared by operators.
* ``operators`` -- DataFrame -> DataFrame steps: panel, features, splits,
  backtests, metrics, reports, portfolio weights, request parsing.
* ``models``    -- boosted-tree learners, hyperparameter search, walk-forward
  fitting and the model store.
* ``sinks``     -- CSV, JSON and run-log writers.
* ``streaming`` -- incremental maintenance of volume and panel tables.
* ``plans``     -- end-to-end jobs over a folder of landed tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
