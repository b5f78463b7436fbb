"""Text corpus preprocessing operators for language model training. The rest of the library does not depend on them.

``queries`` runs each operator on a directory of tables with its production settings. See ``README.md`` in this
package for what each operator does and how it scales.
"""
