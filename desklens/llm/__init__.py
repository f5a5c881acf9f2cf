"""Text corpus preparation for language-model training. Not imported by the rest of the library."""

from pyspark import cloudpickle

from desklens.llm import kernels

# Pickle the kernels by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(kernels)
