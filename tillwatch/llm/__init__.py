"""Text corpus preparation for language model training.

``url_filter``       allowlists and blocklists, extended by mined association rules
``language``         language identification
``warc``             web archives: writing with revisit records, reading with verification
``toxicity``         toxicity scoring
``licences``         licence notice detection and classification by family
``quality``          quality scoring with site-level pooling
``simhash``          near-duplicate document grouping
``neighbours``       approximate nearest neighbour search over embeddings
``mixing``           even interleaving of sources at target weights
``decontamination``  benchmark contamination detection in training text
``jobs``             jobs that run each of these on the tables in a data directory

Nothing else in tillwatch depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
