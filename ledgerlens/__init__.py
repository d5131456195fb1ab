"""ledgerlens: bank-ledger analytics and loan-default scoring on Spark.

The package turns a retail bank's raw export (postings, accounts, clients,
dispositions, cards, loans, standing orders and districts) into monthly account
panels, recurring-payment signatures, client profiles and loan-relative
features, and trains and compares classifiers that rank loans by default risk.
Every step is a DataFrame (or ``pyspark.ml``) job that runs over all accounts
at once; nothing is looped per account on the Spark driver.

Sub-packages:

* ``sources``   -- declared schemas, table readers and writers
* ``functions`` -- column expressions: packed dates, code lists, signed amounts
* ``operators`` -- DataFrame → DataFrame building blocks (ledger, monthly
  panel, recurring payments, profiles, loan alignment, reports)
* ``models``    -- folds, scaling, classifiers, scoring and evaluation
* ``plans``     -- end-to-end jobs that read tables and write results
"""

__version__ = "0.1.0"
