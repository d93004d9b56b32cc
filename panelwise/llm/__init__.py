"""Prepare a text corpus for training language models.

* Scanning: ``licenses``, ``personal_data``, ``secret_scan``, ``decontamination``.
* Scoring: ``toxicity``, ``quality_rules``, ``quality_model``.
* Filtering and sampling: ``url_filter``, ``near_duplicates``, ``mixing``.
* ``queries``: runs these operators on a directory of tables.

Operators take documents with a ``text`` column, plus a ``doc_id`` where a row identifier is needed.
Null text is treated as empty. Output columns overwrite input columns of the same name, and no other
input column affects the result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
