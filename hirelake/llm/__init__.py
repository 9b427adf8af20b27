"""Training-data operators: cleaning, de-duplicating, mixing, sharding and
encoding of large text collections, and scoring them with a language model.

Each module holds one operator with a general DataFrame interface and one query
function of (spark, folder) that applies it to the whole stored table.  Nothing
outside this subpackage imports it.
"""
