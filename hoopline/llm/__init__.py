"""Text corpus preprocessing for language model training.

``secret_scan``      Credential detection using fixed rules and a character-level CNN.
``language_id``      Language identification.
``toxicity``         Toxicity detection, including obfuscated text.
``url_filter``       URL allowlist and blocklist filtering.
``jaccard_join``     Near-duplicate clustering.
``decontamination``  Benchmark contamination detection.
``neighbours``       Nearest neighbour search over embeddings.
``mixing``           Source mixing by target weights.
``warc``             Seekable WARC archives.
``token_files``      Compressed token ID files.
``queries``          Entry points for the above that take a SparkSession and a table directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed. As a result, code that
# runs on executors must not depend on any other part of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
