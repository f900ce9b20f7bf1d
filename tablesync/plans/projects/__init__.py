"""Project imports from source code, shared objects, and cross-project rules.

A *site* is one installation; project and object names are scoped to their site.
"""
