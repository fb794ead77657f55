"""starmart: a Spark-native sales reporting mart.

Turns raw order lines, a customer master and a product catalogue into an
enriched order fact, two dimensions and three summaries, plus the reports and
data-quality checks a sales analytics team runs on them.
"""

__version__ = "0.1.0"
