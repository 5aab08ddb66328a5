"""Graph algorithms implemented as joins and aggregations over an edge list (``src``, ``dst``)."""
