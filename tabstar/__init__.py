"""tabstar: statistical cross-tab reports to a star schema, as Spark jobs.

Workbooks arrive as cell tables; the package fills merged labels, unpivots
cross-tabs, cleans suppressed and locally formatted values, conforms names
across sources, builds keyed dimensions and merges measures into facts.
"""

__version__ = "0.1.0"
