"""Build a lineage graph from plans and convert it to catalog requests.

Every plan node becomes a *process*. A *dataset* represents the rows passed from each child to its parent, with
an additional one at each end of the plan. A *flow* lists the processes of one plan, and a *relationship* links
each parent to each of its children.
"""
