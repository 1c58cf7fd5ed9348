"""Training-data operators: filters, de-duplication, scoring, mixing and packing of documents.

Each module holds one operator with a general interface; `jobs` applies them to the tables of a
data folder. Operators named native use Spark expressions only; the others run numpy kernels over
Arrow batches inside Spark tasks, and every exchange between tasks is a Spark shuffle.
"""
