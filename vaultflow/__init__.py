"""vaultflow: Spark analytics for asynchronous-deposit vaults on EVM chains.

The package turns raw contract logs, block headers, deployment traces and
off-chain reads into typed event tables, request lifecycles, share-price
snapshots with fees and yield, and the position, activity, history and
keeper reports built on them. Every step is a DataFrame transformation, so
the same code runs on a laptop and on a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
