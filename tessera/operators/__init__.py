"""DataFrame -> DataFrame operators for every layer of the lakehouse.

Operators take DataFrames and plain parameters and return lazy DataFrames; they
never collect data to the driver. Writes and reads of stored tables happen in
:mod:`tessera.plans` and :mod:`tessera.streaming`.
"""
