"""Operations that turn a table of documents into training data.

Every operator takes and returns DataFrames.  Documents have the columns
``doc_id, text, lang, source, n_chars``; further columns are carried along
where an operator returns documents.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so that executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
