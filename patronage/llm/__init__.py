"""Training corpus preparation: cleaning, deduplication, decontamination, packing and sharding.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` (string) columns. Unless documented
otherwise, they return one row per input row and pass other columns through, and an output column overwrites an input
column of the same name. Nothing else in the library imports this package.
"""
