SELECT * FROM registered_store
UNION ALL
SELECT -1, 'N/I', 'NAO INFORMADO', 'Nao Informado', 'Nao Informado', 'N/I', 'Nao Informado', NULL, NULL,
       'Nao Informado', 'Nao Informado', 'Nao Informado'
