"""caselink: clean, link and label CRM support cases with Spark.

The library removes machine-generated cases with pattern rules, links cases to
accounts and contacts by exact, fuzzy and vector matching, queues uncertain
matches for review, labels cases from their text and merges the results back by
key, on batch tables or streams.  Everything is expressed as DataFrame plans so
Catalyst and adaptive execution choose the physical strategy.
"""

__version__ = "0.1.0"
