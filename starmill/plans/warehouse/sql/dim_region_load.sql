SELECT * FROM service_region
UNION ALL
SELECT -1, 'N/I', 'Nao Informado', 'Nao Informado', NULL
