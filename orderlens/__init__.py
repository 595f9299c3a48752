"""orderlens: purchase-order document analytics on Spark DataFrames.

Documents (decoded text of supplier order PDFs) become typed order records,
classified into seven document types, reconciled, routed to an archive
ledger and summarised per run.  The acquisition side (portal result pages,
part-request sheets, download attempts) is handled as tables too.

Every operator takes and returns DataFrames and is built from Spark SQL
expressions, so plans stay inside the JVM and scale with the cluster.
"""

__version__ = "0.1.0"
