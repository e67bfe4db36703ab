-- The text fragments that decide an order's category and channel; the least priority wins.
SELECT * FROM (VALUES
    ('category', 1, 'MED', 'Medicamento', 'Saude e Higiene'),
    ('category', 2, 'PETISC', 'Petisco', 'Alimentacao'),
    ('category', 3, 'RA', 'Racao', 'Alimentacao'),
    ('category', 4, 'HIG', 'Higiene', 'Saude e Higiene'),
    ('category', 5, 'BRINQ', 'Brinquedo', 'Bem-estar'),
    ('category', 6, 'ACESS', 'Acessorio', 'Bem-estar'),
    ('category', 7, 'SERV', 'Servico', 'Bem-estar'),
    ('channel', 1, 'WHATS', 'WhatsApp', NULL),
    ('channel', 2, 'APP', 'App', NULL),
    ('channel', 3, 'SITE', 'Site', NULL),
    ('channel', 4, 'LOJA', 'Loja Fisica', NULL),
    ('channel', 5, 'TEL', 'Telefone', NULL)
) AS rules (rule_set, priority, fragment, label, label_group)
