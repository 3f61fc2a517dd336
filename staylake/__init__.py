"""staylake: Spark analytics for a multi-branch hotel chain.

Reports on rooms, stays, guests, revenue and satisfaction; integrity checks of
the declared schema; all-or-nothing loaders; streaming maintenance jobs; and a
few learned models, all written as Spark DataFrame plans.
"""

__version__ = "0.1.0"
