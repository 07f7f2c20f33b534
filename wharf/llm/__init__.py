"""Operators that turn raw web text into language-model training data.

Each module holds one operator with its own interface and, at its end, a job of
``(spark, base_dir)`` that applies it to the landed tables.

What holds for all of them unless they say otherwise: texts are read whole, however long they are;
columns that an operator doesn't need pass through or are left out, whatever their names; repeated
rows each give their result, ties are broken in a fixed way, and an empty table gives an empty result.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that call them, so that executors need
# no installation of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
