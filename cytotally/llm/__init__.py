"""Operators that prepare training data for language models.

The rest of the library does not depend on this subpackage. See ``README.md`` in this directory for the operators.
"""

from cytotally.session import register_pickle_by_value

register_pickle_by_value(__name__)
