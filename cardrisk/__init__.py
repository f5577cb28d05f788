"""cardrisk: payment-card fraud scoring on Spark.

Loads cardholders and transactions, enriches each transaction with the
cardholder's age and the distance from home to merchant, trains and evaluates
a random-forest fraud classifier, and scores new transactions in batch or as a
stream.  Everything is expressed with the DataFrame, SQL, MLlib and Structured
Streaming APIs so that Catalyst plans the work.
"""

DEFAULT_AS_OF = "2024-07-01"
"""Day against which cardholder ages are computed unless a caller passes one."""
