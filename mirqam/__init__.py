"""Arabic corpus analytics and machine-generated text detection on Apache Spark.

The packages are layered, from lowest to highest:

* ``functions``: column expressions for tokens, stems, style measures and splits.
* ``sources``: reading and writing tables, CSV files and text files.
* ``operators``: DataFrame transformations.
* ``models``: fitting, saving and applying vectorizers and classifiers.
* ``plans``: batch jobs from input paths to output paths.
* ``streaming``: streaming jobs over a watched directory.
* ``queries``: predefined analyses over a directory of the standard tables.
"""

__version__ = "0.1.0"
