-- uses: lineage_boundary_datasets, lineage_link_datasets
SELECT * FROM lineage_boundary_datasets
UNION
SELECT domain, qualified_name, 'link' FROM lineage_link_datasets
