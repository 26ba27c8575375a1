-- The words of each category column with their codes, in declared order.
SELECT column_name, unnest(words) AS word, unnest(codes) AS code, generate_subscripts(words, 1) AS place
FROM (VALUES
    ('jour_souscription', ['lundi', 'mardi', 'mercredi', 'jeudi', 'vendredi', 'samedi', 'dimanche'],
        ['L', 'M', 'ME', 'J', 'V', 'S', 'D']),
    ('secteur', ['tech', 'finance', 'commerce', 'santé', 'industrie', 'public', 'éducation'],
        ['TE', 'FI', 'CO', 'SA', 'IN', 'PB', 'EN']),
    ('pays', ['france', 'espagne', 'canada', 'allemagne', 'suisse', 'belgique'], ['FR', 'ES', 'CA', 'DE', 'CH', 'BE']),
    ('taille_entreprise', ['tpe', 'pme', 'eti', 'ge'], ['TPE', 'PME', 'ETI', 'GE']),
    ('plan', ['starter', 'pro', 'business', 'enterprise'], ['STR', 'PRO', 'BUS', 'ENT']),
    ('couleur_theme_interface', ['clair', 'vert', 'bleu', 'violet', 'sombre'], ['C', 'VE', 'B', 'V', 'S']),
    ('groupe_experimentation', ['a', 'b', 'control'], ['A', 'B', 'C'])
) AS vocabulary(column_name, words, codes)
