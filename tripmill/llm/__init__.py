"""Text corpus preprocessing for language model training.

==================== ==========================================================================
``quality_rules``    per-document quality rules and per-host verdicts (empirical beta prior)
``line_dedup``       fuzzy line deduplication by edit distance to earlier lines
``simhash``          near-duplicate document grouping
``substring_dedup``  word-level substring deduplication using difference-cover anchors
``suffix_dedup``     byte-level substring deduplication using longest-previous-factor arrays
``lm_scoring``       cross-entropy difference between a target and a background n-gram model
``mixing``           source mixing to target weights using Sainte-Lague apportionment
``byte_bpe``         byte-level BPE encoding and decoding with Spark higher-order functions
``token_records``    token ids as length-delimited records with an offset index
``neighbours``       approximate nearest neighbour search using multi-index hashing
==================== ==========================================================================

See :mod:`tripmill.llm.corpus` for how these modules handle nulls, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
