"""Preparation of training text at scale: filtering, de-duplication,
decontamination, pseudonyms, tokenization and sharding of document tables.

Every module here works on a DataFrame of documents with a ``doc_id`` and a
``text`` column (other columns are ignored or passed through) and has a
``*_query(spark, source_dir)`` function that applies it to stored tables.
"""
