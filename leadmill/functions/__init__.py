"""Row-level column expressions that run entirely in the JVM.

Building a large expression takes hundreds of Py4J calls, so expressions without parameters are cached.
"""
